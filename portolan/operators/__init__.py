"""DataFrame -> DataFrame operators: cleaning, ids, decoding, star builders, checks, reports."""
