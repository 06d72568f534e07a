"""DataFrame transformations. Non-finite inputs must already be null, as the readers ensure."""
