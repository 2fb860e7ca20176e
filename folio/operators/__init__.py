"""Table operators: plain DataFrame-to-DataFrame functions."""
