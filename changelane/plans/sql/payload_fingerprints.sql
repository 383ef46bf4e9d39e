-- First 16 hex digits of SHA-256 over each payload; SQL NULL hashes as 'null' (DuckDB).
SELECT seq, substr(sha256(coalesce(value, 'null')), 1, 16) AS fp FROM change_log
