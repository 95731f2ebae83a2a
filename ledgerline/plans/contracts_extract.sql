-- Raw contract rows delivered in 2026: address and bytecode, unchanged.
SELECT address, bytecode FROM chain_contracts WHERE date BETWEEN '2026-01-01' AND '2026-12-31'
