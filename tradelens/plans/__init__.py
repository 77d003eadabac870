"""Facts, dimensions and analyses, each a DataFrame -> DataFrame function."""
