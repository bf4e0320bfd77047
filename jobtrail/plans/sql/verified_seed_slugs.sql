SELECT slug FROM board_seeds WHERE verified
