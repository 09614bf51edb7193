"""DataFrame-to-DataFrame operators: staging, reshaping, marts, reports, sketches."""
