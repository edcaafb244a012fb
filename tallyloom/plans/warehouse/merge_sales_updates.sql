-- uses: latest_lines, latest_messages
SELECT line_id, update_id, unnest(warehouse) FROM latest_messages WHERE change_kind <> 'delete'
UNION ALL
SELECT line_id, NULL, unnest(warehouse) FROM latest_lines ANTI JOIN latest_messages USING (line_id)
