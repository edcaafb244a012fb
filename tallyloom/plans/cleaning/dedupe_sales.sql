-- uses: latest_lines
SELECT * EXCLUDE (source, update_id, change_kind, changed_at, report, warehouse, is_reportable)
FROM latest_lines
