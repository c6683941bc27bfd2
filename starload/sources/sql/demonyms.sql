SELECT lookup_key, lookup_value FROM ${lookup_json_scan} WHERE file_name = 'demonyms.json'
