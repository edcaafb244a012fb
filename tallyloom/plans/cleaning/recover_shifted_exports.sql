-- uses: typed_ledger_lines
SELECT row_id, unnest(typed) FROM typed_ledger_lines WHERE is_kept AND shifted
