SELECT row_key, family, qualifier, ts, version, value FROM versioned WHERE version <= 100
