"""DataFrame transformations that implement the analyses. Monetary amounts keep their decimal type."""
