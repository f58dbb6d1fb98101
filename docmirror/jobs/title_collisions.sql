-- Titles held by two or more live documents.
SELECT title, count(*) AS documents FROM doc_store WHERE NOT trashed GROUP BY title HAVING count(*) >= 2
