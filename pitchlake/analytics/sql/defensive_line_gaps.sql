-- uses: back_line_gaps
SELECT * FROM back_line_gaps
