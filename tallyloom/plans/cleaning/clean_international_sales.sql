-- uses: typed_ledger_lines
SELECT unnest(typed) FROM typed_ledger_lines WHERE is_kept AND NOT shifted
