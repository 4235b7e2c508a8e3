"""DataFrame transformations. They are independent of storage paths, and the current time is always passed in."""
