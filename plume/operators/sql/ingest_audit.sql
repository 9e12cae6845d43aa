SELECT uid, filename, split, expected_path, n_lines, n_bad_lines, status FROM audit
