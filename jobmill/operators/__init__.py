"""DataFrame transformations, from cleaning a raw dump to summarizing a release."""
