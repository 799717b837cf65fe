SELECT *
FROM flat_txns
