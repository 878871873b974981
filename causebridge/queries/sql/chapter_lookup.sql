SELECT DISTINCT chapter_no AS capitulo, title AS nombre_capitulo
FROM classification_sheet WHERE class_kind = 'chapter'
