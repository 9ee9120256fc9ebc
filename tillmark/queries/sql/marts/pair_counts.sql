-- Purchases counted in lines.
SELECT *, lines AS n, discounted_lines AS discounted, span_rows AS around FROM pair_spans
