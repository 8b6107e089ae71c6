SELECT report, key, cnt FROM typed
