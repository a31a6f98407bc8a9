"""Writers: snapshots, delimited batches, daily history, object moves and delivery ledgers."""
