"""DataFrame transformations: business rules for listings and the skew-safe operators they use."""
