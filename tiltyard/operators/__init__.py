"""DataFrame-to-DataFrame transformations, independent of where the input is stored."""
