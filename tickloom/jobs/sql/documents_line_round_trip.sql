SELECT doc_id, nullif(lang, '') AS lang, nullif(source, '') AS source, nullif(text, '') AS text,
       nullif(n_chars, 0) AS n_chars
FROM documents
