-- Latest ledger entry of every endpoint and period key.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY endpoint, parameter_key
        ORDER BY last_success DESC, created_at DESC, (last_value IS NOT NULL) DESC, last_value DESC NULLS LAST) AS rn
    FROM checkpoint_ledger
)
SELECT endpoint, parameter_key, last_value, last_success, last_value IS NOT NULL AS done FROM ranked WHERE rn = 1
