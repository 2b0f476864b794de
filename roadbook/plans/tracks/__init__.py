"""Analysis of recorded ride tracks."""
