"""DataFrame operators of the catalogue: cleaning, profiling, sampling,
features, clustering, text and product-table checks."""
