-- uses: valued_moves
SELECT * FROM valued_moves
