"""DataFrame transformations. Each processes all files at once, identifying them by a column instead of looping."""
