"""DataFrame transformations that find cost overruns in public contract payments."""
