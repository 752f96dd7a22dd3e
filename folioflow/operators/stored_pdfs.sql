SELECT shard_id, item_id, source_item_id, mime_type, storage_hash
FROM item_attachments WHERE mime_type = 'application/pdf' AND storage_hash IS NOT NULL
