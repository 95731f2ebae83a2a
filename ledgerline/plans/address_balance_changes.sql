-- Value received and sent and fees paid per address; each hash of 2026 counts as last delivered.
WITH r AS (SELECT DISTINCT date, trim(hash, ' ') AS hash, nonce, trim(from_address, ' ') AS from_address,
             trim(to_address, ' ') AS to_address, value, gas, gas_price, receipt_gas_used,
             max_priority_fee_per_gas, max_fee_per_gas, transaction_type, receipt_status,
             trim(receipt_contract_address, ' ') AS receipt_contract_address,
             trim(block_hash, ' ') AS block_hash
      FROM chain_txs WHERE date BETWEEN '2026-01-01' AND '2026-12-31'),
t AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY hash ORDER BY date DESC,
        nonce DESC NULLS LAST, from_address DESC NULLS LAST, to_address DESC NULLS LAST,
        value DESC NULLS LAST, gas DESC NULLS LAST, gas_price DESC NULLS LAST,
        receipt_gas_used DESC NULLS LAST, max_priority_fee_per_gas DESC NULLS LAST,
        max_fee_per_gas DESC NULLS LAST, transaction_type DESC NULLS LAST,
        receipt_status DESC NULLS LAST, receipt_contract_address DESC NULLS LAST,
        block_hash DESC NULLS LAST) = 1),
m AS (SELECT *, CASE WHEN receipt_status = 0 THEN 0.0 ELSE coalesce(value, 0.0) END::DOUBLE AS moved FROM t),
s AS (SELECT from_address AS address, 0.0::DOUBLE AS received, moved AS sent,
             coalesce(CAST(receipt_gas_used AS HUGEINT) * gas_price, 0) AS fee FROM m
      UNION ALL
      SELECT coalesce(to_address, receipt_contract_address), moved, 0.0, 0 FROM m)
SELECT address, sum(received) AS received, sum(sent) AS sent,
       CAST(sum(fee) AS DECIMAL(38, 0)) AS fees_paid, sum(received) - sum(sent) - sum(fee)::DOUBLE AS net_change
FROM s WHERE address IS NOT NULL GROUP BY 1
