-- uses: spool_pieces
SELECT conn_id, line_no, line, complete FROM spool_pieces
