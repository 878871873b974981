SELECT * FROM edited_resolver
