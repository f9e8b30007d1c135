SELECT * FROM compacted_store
