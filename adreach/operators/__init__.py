"""DataFrame operators: typing, identity joins, purchases, exposure, quality audits, graph, sketches, skew, SQL."""
