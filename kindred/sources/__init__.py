"""Table readers and writers, declared schemas, model bundles and work folders."""
