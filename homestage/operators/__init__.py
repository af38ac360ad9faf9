"""Generic DataFrame operators, independent of the listing model and designed to tolerate skew on any key."""
