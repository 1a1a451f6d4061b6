SELECT service_date, i.last_modified, file_url,
       CASE WHEN status IS NULL THEN 'new'
            WHEN m.last_modified IS NULL THEN 'unstamped'
            ELSE 'revised' END AS reason
FROM source_index AS i LEFT JOIN ingest_manifest AS m USING (service_date)
WHERE m.last_modified IS NULL OR i.last_modified > m.last_modified
