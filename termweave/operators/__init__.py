"""DataFrame operators: indexing, matching, joining and ordering."""
