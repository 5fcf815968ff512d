-- What a batch load of the whole feed would stage.
SELECT * FROM ${staged_feed}
