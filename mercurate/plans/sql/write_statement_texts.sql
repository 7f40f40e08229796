-- Documents' texts by source.
SELECT source, text FROM documents
