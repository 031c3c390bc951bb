"""DataFrame operators: cleaning, quarantine, aggregates, detail tables,
lookups, rankings, feed quality, sketches, request handling and the rating model."""
