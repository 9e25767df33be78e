"""DataFrame operators shared by the jobs: versions, numbering, keys, sketches."""
