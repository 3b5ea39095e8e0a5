"""DataFrame transformations that implement the service's business logic without writing outputs."""
