-- Every answered cell of the three exports, each submission once.
-- raw_tables to cells
SELECT surveyed_in, response_uid, column_code, cell FROM cells
