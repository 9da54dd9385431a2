SELECT * FROM backtest
