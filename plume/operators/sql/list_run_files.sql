SELECT row_number() OVER (ORDER BY path COLLATE "C") AS ordinal, path, split_part(path, '/', 1) AS folder,
       substr(path, strpos(path, '/') + 1) AS name, size_bytes
FROM series_files WHERE path LIKE '%.csv'
