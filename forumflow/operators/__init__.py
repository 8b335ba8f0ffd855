"""DataFrame operators: crawl steps and the skew-resistant primitives they are built on."""
