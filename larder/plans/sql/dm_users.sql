-- User dimension on a first load: latest staged version per user with a present name and login.
-- columns: natural
-- needs: _first_load
SELECT user_id, user_name, user_login FROM dm_users
