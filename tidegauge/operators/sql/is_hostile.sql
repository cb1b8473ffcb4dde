-- Whether `root_code` is one of the default hostile codes.
root_code IN ('13', '14', '15', '16', '17', '18', '19')
