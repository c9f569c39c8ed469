-- Frame ids stored more than once.
SELECT frame_id, count(*) AS docs, min(saved_at) AS first_saved, max(saved_at) AS last_saved,
       count(DISTINCT replace(replace(frame, chr(13), ''), chr(10), '')) = 1 AS same_frame
FROM evidence_docs GROUP BY frame_id HAVING count(*) >= 2
