"""Business logic as DataFrame transformations, independent of sources and sinks."""
