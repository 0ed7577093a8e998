-- uses: positions_near_quakes
SELECT * FROM positions_near_quakes WHERE abs(gap_s) <= 3600
