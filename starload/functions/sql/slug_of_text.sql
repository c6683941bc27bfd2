-- An expression: the slug of the column `text`.
regexp_replace(replace(text, ' ', '_'), '[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85-]', '', 'g')
