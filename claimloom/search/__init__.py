"""Policy document search: chunking, indexing, ranking and question answering."""
