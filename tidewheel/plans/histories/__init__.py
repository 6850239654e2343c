"""Values collected per key and emitted when a trigger fires."""
