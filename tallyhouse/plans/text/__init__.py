"""Word counts over directories of text files."""
