-- Purchases counted in receipts.
SELECT *, receipts AS n, discounted_receipts AS discounted, span_receipts AS around FROM pair_spans
