SELECT * FROM clean_register
