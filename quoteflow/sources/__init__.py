"""Sources: landed topic tables, Kafka topics and archived text files."""
