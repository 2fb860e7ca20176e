"""Settings that jobs give to sessions built elsewhere."""

from unittest.mock import MagicMock

import pytest

from folio.session import FOLDER_CONF, prepare_for_folders


@pytest.mark.parametrize("started_with", [False, True])
def test_only_settings_that_a_session_lacks_are_made(started_with):
    spark = MagicMock()
    spark.sparkContext.getConf.return_value.contains.return_value = started_with
    prepare_for_folders(spark)
    made = {call.args for call in spark.conf.set.call_args_list}
    assert made == (set() if started_with else set(FOLDER_CONF.items()))
