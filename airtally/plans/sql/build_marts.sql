-- Building through stored tables gives the same analytics table as the direct query.
SELECT * FROM @user_analytics()
