"""Jobs that combine the operators: ingest, train, evaluate, monitor, promote and archive."""
