SELECT id, name FROM publishers
