"""DataFrame transformations and fitted encoders."""
