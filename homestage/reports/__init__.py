"""Tables and market reports built from the delivered listings and the staged warehouse."""
